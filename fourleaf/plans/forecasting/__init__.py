"""Forecast each customer's future revenue, or customer lifetime value (CLV), from the 55 features."""
