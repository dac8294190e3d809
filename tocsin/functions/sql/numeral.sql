-- A regular expression for a whole cell that is a numeral.
'^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'
