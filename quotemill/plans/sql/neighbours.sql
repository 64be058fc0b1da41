-- Every edge of the undirected network, once in each direction.
SELECT src, dst FROM {directed_links} UNION SELECT dst, src FROM {directed_links}
