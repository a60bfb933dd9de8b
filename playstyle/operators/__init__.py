"""DataFrame operators: cohort selection, features, clustering, projection, storage and reports."""
