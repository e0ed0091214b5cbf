"""Jobs that prepare a text corpus for language-model training.

Each module holds one operation over a table of documents (``doc_id``,
``text``, ``lang``, ``source``): quality rules, language identification,
near-duplicate removal, secret removal, token counts, packing, shuffling and
materialisation in training order.  :mod:`queries` applies them to a folder of
stored tables.
"""
