"""Flight-connection analytics and risk models on Apache Spark.

This module has no imports so that ``connrate.portable`` can be used without Spark installed.
"""
