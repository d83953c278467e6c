"""``DataFrame -> DataFrame`` steps of the counting jobs.

Every operator works on batch and streaming DataFrames alike unless its
docstring says otherwise, so a backfill and the live job share one plan.
"""
