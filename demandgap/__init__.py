"""Request-versus-plan demand comparison on Spark.

Compares a demand REQUEST with a PLAN month by month: finds month columns by their
Portuguese headers, reads quantities, applies the plan-domain and user filters, and builds
variance reports at need, series and forecast-product level, each with row and grand totals.
"""
