-- uses: slots
SELECT id, test, appointment, first_appearance, last_appearance FROM slots
