WITH RECURSIVE signed AS (
  SELECT sha, [
    author,
    translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    translate(login, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  ] AS signature
  FROM $commit_records WHERE reason IS NULL
), signatures AS (
  SELECT DISTINCT signature, nullif(signature[2], '') AS email, nullif(signature[3], '') AS login
  FROM signed
), links AS (
  SELECT * FROM (
    SELECT a.signature, b.signature AS other FROM signatures a JOIN signatures b USING (email)
    UNION
    SELECT a.signature, b.signature FROM signatures a JOIN signatures b USING (login)
  )
), reached AS (
  SELECT signature, signature AS other FROM signatures
  UNION
  SELECT reached.signature, links.other FROM reached JOIN links ON links.signature = reached.other
), members AS (
  SELECT signature, min(other) AS smallest, count(*) AS signature_count FROM reached GROUP BY ALL
)
SELECT signature[1] AS name, signature[2] AS email, signature[3] AS login,
  smallest[1] AS identity_name, smallest[2] AS identity_email, smallest[3] AS identity_login,
  signature_count, commit_count
FROM members
JOIN (
  SELECT smallest, count(DISTINCT sha) AS commit_count
  FROM members JOIN signed USING (signature) GROUP BY smallest
) USING (smallest)
