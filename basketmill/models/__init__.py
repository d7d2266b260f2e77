"""Models that are fitted from itemset counts and then applied row by row, without a shuffle."""
