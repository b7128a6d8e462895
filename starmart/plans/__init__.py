"""Jobs of the sales model, each a composition of the library's operators."""
