"""Operators that prepare text corpora for language-model training.

Every operator takes a table of documents (``doc_id`` and ``text``; other
columns pass by untouched) and returns a DataFrame.  Nothing outside this
package imports it.
"""
