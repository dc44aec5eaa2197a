"""Text corpus preprocessing for language model training.

``dedup`` finds near-duplicates and repeated passages, ``filters`` scores toxicity and quality,
``privacy`` detects and redacts PII, ``mixing`` weights sources and ``tokens`` handles token
counting and encoding. ``jobs`` applies each of them to a directory of tables. Nothing else in the
library depends on this package.

Throughout, a *word* is a sequence of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Operators that add columns overwrite input columns with the same
names and pass all others through.
"""
