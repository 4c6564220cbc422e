-- The departments that the sales register covers.
SELECT printf('%02d', number) FROM range(1, 96) mainland (number) WHERE number NOT IN (20, 57, 67, 68)
UNION ALL
SELECT unnest(['2A', '2B', '971', '972', '973', '974'])
