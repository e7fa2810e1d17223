"""Market basket analysis: association rules, co-purchases, itemsets, bundles and similarity."""
