"""Network analysis over edge tables.

An edge table has endpoint columns ``src`` and ``dst``; a node table has ``id``. Node ids are 64-bit
integers. Unless documented otherwise, ``edges`` is the output of ``edges.to_undirected`` and
``arcs`` is the output of ``edges.to_directed``.
"""
