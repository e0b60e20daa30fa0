"""Text corpus preparation for language model training: filter, deduplicate, mix, pack and store.

A *documents* table has an integer ``doc_id`` column and a ``text`` column; some operators also read
``source`` and ``lang``. Ids may be duplicated or null, and each operator documents how it handles
those cases. The rest of the library does not depend on this subpackage.
"""
