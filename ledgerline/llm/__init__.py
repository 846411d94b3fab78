"""Preparing text corpora for language-model training.

Each module holds one operator on tables of documents or web pages: sharding,
language-model scoring, sequence packing, personal data, benchmark
decontamination, licence notices, toxicity, page text, near copies and exact
copies. ``queries`` holds the ready-made jobs over a folder of tables.
"""
