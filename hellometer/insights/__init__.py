"""Exact analyses of adoption, retention and revenue.

Functions that take ``activity`` expect the output of ``operators.filters.filter_customer_activity``.
"""
