SELECT * FROM {{keyed_rows}}
