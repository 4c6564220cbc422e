-- A pattern for the Unicode white space at either end of a text.
'^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+\z'
