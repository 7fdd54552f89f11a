"""Text corpus preparation for language model training.

See ``line_quality``, ``quality_rules``, ``toxicity`` and ``simhash`` for filtering;
``recursive_bpe``, ``token_files``, ``packing`` and ``sharding`` for tokenization and data layout;
``voronoi_search`` for vector search; and ``tool_calls`` for chat data. ``plans`` runs these
operators on a directory of tables.

Each document has an integer ``doc_id`` and a ``text`` column. The rest of the library does not
import this package.
"""
