SELECT * EXCLUDE (way) FROM emitted_entries WHERE way = 'streamed'
