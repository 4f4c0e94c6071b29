"""Reports and jobs composed from the operators.

Every report has a core function over DataFrames with explicit parameters and
a ``run_*`` function taking ``(spark, base_dir)`` that reads the dataset folder
and applies the standard parameters in ``starledger.plans.defaults``.
"""
