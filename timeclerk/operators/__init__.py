"""Operators from DataFrame to DataFrame: validation, integration, attendance, allowance and leave."""
