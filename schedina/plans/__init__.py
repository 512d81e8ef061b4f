"""Promotion settings, the four campaigns, the all-promotions runner and the jobs, one function of
``(spark, folder)`` per report."""
