"""Operators that prepare text corpora for model training.

Each module holds one operator with its own interface; ``queries`` applies them
to a folder of tables.  Python stages run on Arrow batches inside Spark tasks.
"""
