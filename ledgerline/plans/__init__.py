"""The banking jobs: one function per published table.

Every job function takes ``(spark, folder)`` where ``folder`` holds the landed
feeds (``customer_feed``, ``account_txns``, ``app_users``) and returns the
table it publishes as a DataFrame. Frame-level builders (``*_frame``) take and
return DataFrames so that batch and streaming runs share one definition.
"""
