"""Preparing text corpora for language-model training.

Each module holds one operator on tables of documents, pages or vectors;
:mod:`recibo.llm.jobs` applies them to a dataset folder.  Nothing else in the
library imports this package.
"""
