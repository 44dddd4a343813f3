"""Sources: raw tables, worksheet rows, workbooks, CSV, catalog SQL and the driver list."""
