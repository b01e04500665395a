"""DataFrame -> DataFrame operators: the star model, vintages, analyses and checks."""
