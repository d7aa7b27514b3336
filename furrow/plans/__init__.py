"""Reports and analyses, each a function from ``FarmTables`` (and parameters) to a DataFrame."""
