"""The batch jobs.

Each job is a function from DataFrames to a DataFrame, plus an entry point named ``run_<job>`` that
takes a session and a data folder, reads the inputs and writes the outputs.
"""
