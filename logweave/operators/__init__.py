"""DataFrame operators: counting, ranking, ordered prefixes, joins, regression."""
