-- Stable user split: md5 bucket of '42:' || userId, train below 80, fold = bucket mod 3.
WITH u AS (SELECT DISTINCT userId FROM listen_events WHERE userId IS NOT NULL AND userId <> ''),
b AS (SELECT userId, CAST(CAST(('0x' || substr(md5('42:' || userId), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket FROM u)
SELECT userId, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split,
  CAST(bucket % 3 AS INTEGER) AS fold FROM b
