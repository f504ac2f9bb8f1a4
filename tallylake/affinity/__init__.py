"""Market basket analysis: product pairs, itemsets, co-purchase graphs and customer similarity."""
