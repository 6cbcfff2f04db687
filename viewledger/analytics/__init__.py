"""Reports and analyses that transform warehouse DataFrames into result DataFrames."""
