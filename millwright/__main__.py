from millwright.cli import main

main()
