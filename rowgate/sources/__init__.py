"""Sources: typed schemas, configured file readers and the landing-zone layout."""
