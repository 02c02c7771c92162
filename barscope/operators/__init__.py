"""DataFrame transformations.

Operators on daily series are lazy. Operators on unbounded groups trigger Spark jobs eagerly and
materialize their intermediate results in the cluster's shared directory.
"""
