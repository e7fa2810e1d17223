"""DataFrame transformations, parameterised by column name and independent of the sales schema."""
