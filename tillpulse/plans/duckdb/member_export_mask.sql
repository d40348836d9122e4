SELECT sha256('retail-2025:' || CAST(member_id AS VARCHAR)) AS pseudonym,
       repeat('*', greatest(length(card_no) - 4, 0)) || right(card_no, 4) AS card_masked,
       CASE WHEN email IS NOT NULL THEN left(split_part(lower(trim(email)), '@', 1), 1) || '***@' ||
            CASE WHEN position('@' IN lower(trim(email))) > 0 THEN split_part(lower(trim(email)), '@', -1) ELSE lower(trim(email)) END END AS email_masked,
       CASE WHEN phone IS NOT NULL THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) END AS phone_last4,
       CASE WHEN birth_year >= 1910 THEN CAST(floor(birth_year / 10) * 10 AS INTEGER) END AS birth_decade,
       tier
FROM members
