"""Prepare text corpora for language-model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. They select only the columns they need, so extra
columns cannot cause name collisions. Null text is treated as empty. Nothing else in the library imports this
package.
"""
