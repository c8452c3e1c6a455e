"""The jobs. Each takes a session and a data folder, wires operators to tables, and returns its result.

A job that writes also takes ``output_dir``, where it publishes the next version of its tables.
"""
