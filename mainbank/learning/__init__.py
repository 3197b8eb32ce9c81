"""Models trained on the score panel and payment data. All customer-level processing runs in Spark.

Fitted parameters are rounded before use so that predictions do not depend on task completion order.
"""
