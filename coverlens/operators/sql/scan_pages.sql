-- Readable pages with Windows line ends normalized, and their length in characters.
SELECT snapshot_id, run_id, file_path, replace(html, chr(13) || chr(10), chr(10)) AS html_text, length(html_text) AS n_chars
FROM snapshots WHERE html IS NOT NULL
