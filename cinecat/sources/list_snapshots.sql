-- Snapshot-folder files whose name ends with .json.
SELECT path, name, size, modified FROM snapshot_files WHERE suffix(name, '.json')
