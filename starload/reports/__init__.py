"""Reports and exports over the star schema."""
