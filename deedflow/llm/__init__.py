"""Training-data operators: deduplication, filtering, tokenising, mixing and
packing of large text collections.

Each operator is a module of its own with a general interface;
:mod:`deedflow.llm.jobs` applies them to the tables of a folder.
"""
