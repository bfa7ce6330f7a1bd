-- uses: staged_{feed}
FROM staged_{feed}
