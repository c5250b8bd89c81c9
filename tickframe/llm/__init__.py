"""Prepare text corpora for training language models.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise,

- null text is treated as empty, and a null ``doc_id`` is treated as a regular id;
- every row is a document, so repeated rows count as duplicate documents;
- extra columns are passed through, unless an output column of the same name overwrites them;
- empty input produces an empty result with the same output schema.

``plans`` contains predefined pipelines that run on a folder of tables. The rest of the library
does not depend on this subpackage.
"""
