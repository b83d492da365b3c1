-- Digests of each file's full content.
SELECT host, acquisition, path, name, length, md5(content) AS md5, sha256(content) AS sha256 FROM artifacts
