"""Pipelines and report jobs composed from the operators.

Functions named ``*_job`` take ``(spark, tables_dir)``, read the input tables of that
folder and return the job's result as a DataFrame.
"""
