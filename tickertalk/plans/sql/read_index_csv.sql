{{index_values}}
