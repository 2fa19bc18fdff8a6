-- The characters that are trimmed from categories: Unicode White_Space and U+001C to U+001F.
SELECT string_agg(chr(code::INTEGER), '') AS characters
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INTEGER), '[\x09-\x0d\x1c-\x1f\x{85}\p{Z}]')
