"""Operators that prepare a text corpus for language model training.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

* every row is a document, including duplicate rows and rows with a null ``doc_id``;
* null text is treated as empty, and text of any length is processed in full;
* empty input produces an empty result with the usual schema;
* other columns pass through unless overwritten by an output column of the same name;
* the result does not depend on row order, partitioning or task retries.
"""
