-- Stop tag to physical node: delete _IB, then _OB, then _ar.
SELECT DISTINCT tag, replace(replace(replace(tag, '_IB', ''), '_OB', ''), '_ar', '') AS node
FROM stops WHERE tag IS NOT NULL
