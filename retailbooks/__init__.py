"""Spark jobs for a furniture retailer's monthly sales reporting.

Two monthly reports - completed sales by finance plan, and gross margin by
product family - plus the views and checks around them, written as
DataFrame plans over invoice, item-sales, cost and ledger tables.
"""
