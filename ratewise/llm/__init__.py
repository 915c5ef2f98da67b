"""Preparation of text corpora for language-model training.

Each module holds one operator as functions on DataFrames, and one job that
applies it to the tables of a data folder: main-text extraction from web
pages, near-duplicate search over vectors and over word shingles, removal of
repeated passages, tokenizing to exact ids, archives of web records, quality
selection, language identification, benchmark decontamination and compact
token files.
"""
