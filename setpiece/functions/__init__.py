"""Column-to-Column helpers: classifiers, pitch geometry, text and dates."""
