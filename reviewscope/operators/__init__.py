"""DataFrame-to-DataFrame operators: counts, rankings, city joins, layouts, cleaning, sketches,
sampling, merges and text models."""
