from millwright.llm.cli import main

main()
