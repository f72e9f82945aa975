"""Text corpus preparation for language model training: filter, deduplicate, mix and pack.

Operators are DataFrame-to-DataFrame functions. Document operators require the columns ``doc_id``
(an integer) and ``text``. Other columns pass through unchanged unless an output column with the
same name overwrites them. ``queries`` applies each operator to a stored table.
"""
