SELECT * FROM commits WHERE author <> '' AND NOT contains(lower(author), '[bot]')
