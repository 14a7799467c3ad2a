-- uses: file_cards
SELECT * FROM file_cards
