"""Training-data operators: language identification, near-duplicate joins,
source mixing, tokenization, license scans, vector search and corpus scores.

Each module holds one operator and the job that applies it to a folder of
tables.  Nothing else in the library imports this subpackage.
"""
