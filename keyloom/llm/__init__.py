"""Operators that prepare a text corpus for training a language model.

Inputs are tables of *documents* (``doc_id, text``, plus ``lang`` or ``source`` for some operators)
or *pages* (``page_id, url, html``). All operators handle edge cases the same way:

- Null text is treated as an empty string. Text is always processed in full.
- A null ID, language or source is treated as a regular value.
- Reports have one row per input row, so duplicate rows are preserved.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect an operator, regardless of their names. Reports drop them and filters
  pass them through unchanged. An added column overwrites any input column with the same name.

Nothing else in the library depends on this package.
"""

from keyloom.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
