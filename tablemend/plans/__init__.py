"""Jobs for restaurant menu data, built from the generic operators.

A job is a function that takes a SparkSession and a dataset directory and returns a DataFrame.
Jobs that write tables also accept an ``output_dir``, and write to scratch space if it is omitted.
"""
