SELECT * FROM {{episodes}}
