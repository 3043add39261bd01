-- The category of the raw label in the column "desc".
replace(regexp_replace(trim("desc", ' '), '^[a-z][^\n\r\x{85}\x{2028}\x{2029}] ', ''), ' - ', ' ')
